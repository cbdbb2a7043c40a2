"""Word lists for personal name detection. They are supplementary: most names are detected without them."""

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Margaret Maria Marie Mary Monika Nathalie Olivia
        Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andreas Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James
        Javier John José Joseph Juan Jürgen Klaus Luis Manuel Matthew Michael Mohammed Nicolas Paul Peter Pierre Rahul
        Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αγγελική Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
    ("arabic", "female"): "خديجة زينب سارة عائشة فاطمة ليلى مريم".split(),
    ("arabic", "male"): "إبراهيم أحمد حسين خالد محمد محمود مصطفى يوسف".split(),
}
# Titles by the gender they indicate.
TITLES = {
    "female": "Mrs Ms Miss Lady Frau Madame Mme Señora Sra السيدة الدكتورة".split(),
    "male": "Mr Sir Herr Monsieur Señor السيد الدكتور".split(),
    None: "Dr Prof Professor".split(),
}
GREETINGS = "Dear Hello Hi Liebe Lieber Cher Chère Estimada Estimado".split()
# Family name particles, and the articles that may follow them.
PARTICLES = "van von de del della di da dos du al bin ibn ter بن بنت".split()
ARTICLES = "der den la le los".split()
# Context words that often follow a person's name.
VERBS = (
    """said says wrote writes met told asked replied added explained thanked signed who
    sagte schrieb dit dijo""".split()
)
# Prefixes and suffixes that mark adjacent capitalised words as a place or an organisation.
PLACE_PREFIXES = "the in new san santa los las saint st north south east west lake mount fort port".split()
PLACE_SUFFIXES = """street road avenue square city county island river valley university college school institute museum
    hospital airport bank group company corp corporation inc ltd gmbh foundation license""".split()
# Common sentence-initial words, for corpora too small to identify them by frequency. Some are also family names.
COMMON_WORDS = """a about after all also an and as at before but by can for from he her here his how however i if it
    its later may meanwhile my no not now of on or our please she since so still thanks that their then there these they
    this those to today tomorrow we well what when where while who why will with yes yesterday you your
    monday tuesday wednesday thursday friday saturday sunday
    january february march april june july august september october november december""".split()
# The most common Chinese and Japanese family names, and the honorifics that follow a name.
HAN_FAMILY_NAMES = "王 李 张 張 刘 劉 陈 陳 杨 楊 黄 赵 趙 吴 周 徐 孙 朱 胡 郭 林 佐藤 鈴木 高橋 田中 伊藤 渡辺 山本 中村".split()
HAN_HONORIFICS = "先生 女士 小姐 教授 医生 博士 さん 様 氏".split()
# Gendered suffixes of Slavic and Greek family names, and the suffixes used for synthetic given names.
GENDERED_ENDINGS = (
    "ов ова ев ева ин ина ский ская ski ska ov ova ová ος ου ης η ας α".split()
)
GIVEN_NAME_ENDINGS = {
    ("latin", "female"): "a",
    ("latin", "male"): "o",
    ("cyrillic", "female"): "а",
    ("cyrillic", "male"): "р",
    ("greek", "female"): "α",
    ("greek", "male"): "ς",
    ("arabic", "female"): "ة",
    ("arabic", "male"): "د",
}
